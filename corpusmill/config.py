"""Per-source ingest and export settings.

A run is described by frozen dataclasses on the driver.  Every threshold,
list and schedule is a parameter; the defaults describe the four standard
sources.  ``validate_sources`` checks settings before any data is read.
"""

from __future__ import annotations

from dataclasses import dataclass, field, replace

MEDICAL = "medical"
CODE = "code"

LANGUAGE_POLICIES = ("lenient", "strict")


@dataclass(frozen=True)
class SourceSpec:
    """How one source is ingested and exported."""

    name: str
    domain: str  # 'medical', 'code' or a language code such as 'en'
    subset: str | None = None  # required meta.pile_set_name; None keeps every row
    min_chars: int = 100
    cap_mib: float = 50.0
    expected_language: str = "en"
    language_policy: str = "lenient"
    check_copyright: bool = True
    required_fields: tuple[str, ...] = ()
    required_metadata: tuple[str, ...] = ()
    check_license: bool = False
    allowed_licenses: tuple[str, ...] = ()
    vocab_size: int = 32000

    @property
    def is_language_domain(self) -> bool:
        return self.domain not in (MEDICAL, CODE)


DEFAULT_SOURCES: tuple[SourceSpec, ...] = (
    SourceSpec("med_abstracts", MEDICAL, subset="MedAbstracts", min_chars=100, cap_mib=50, vocab_size=40000),
    SourceSpec("web_crawl", "en", subset=None, min_chars=50, cap_mib=50, vocab_size=32000),
    SourceSpec("code_repos", CODE, subset="CodeRepos", min_chars=100, cap_mib=50, vocab_size=50000),
    SourceSpec("encyclopedia", "en", subset="Encyclopedia (en)", min_chars=100, cap_mib=20, vocab_size=28000),
)


# Licenses under which code may be used for training.
ALLOWED_LICENSES = ("MIT", "Apache-2.0", "BSD-3-Clause")

# The same sources with what the default settings leave open: licensed code only, and prose surely in its language.
STRICT_SOURCES = tuple(
    replace(s, check_license=s.domain == CODE, allowed_licenses=ALLOWED_LICENSES, language_policy="strict") for s in DEFAULT_SOURCES)


@dataclass(frozen=True)
class ExportSpec:
    """Layout of the training export."""

    seed: int = 42
    train_share: float = 0.9
    min_pair_freq: int = 2
    shard_bytes: int = 104_857_600
    bytes_per_token: int = 4
    buckets: tuple[tuple[int, int], ...] = ((0, 128), (129, 256), (257, 512), (513, 1024), (1025, 1_000_000_000))
    block_rows: int = 1000


DEFAULT_EXPORT = ExportSpec()

# Default curriculum: phase -> source -> weight.
DEFAULT_SCHEDULE: tuple[tuple[str, str, float], ...] = (
    ("phase_1", "med_abstracts", 0.4), ("phase_1", "web_crawl", 0.3),
    ("phase_1", "code_repos", 0.2), ("phase_1", "encyclopedia", 0.1),
    ("phase_2", "med_abstracts", 0.3), ("phase_2", "web_crawl", 0.4),
    ("phase_2", "code_repos", 0.2), ("phase_2", "encyclopedia", 0.1),
    ("final", "med_abstracts", 0.25), ("final", "web_crawl", 0.25),
    ("final", "code_repos", 0.25), ("final", "encyclopedia", 0.25),
)


@dataclass(frozen=True)
class RunSpec:
    sources: tuple[SourceSpec, ...] = DEFAULT_SOURCES
    export: ExportSpec = field(default_factory=ExportSpec)


def validate_sources(sources) -> tuple[SourceSpec, ...]:
    """Fail early on settings that cannot run."""
    sources = tuple(sources)
    if not sources:
        raise ValueError("no sources configured")
    names = [s.name for s in sources]
    if len(set(names)) != len(names):
        raise ValueError(f"duplicate source names: {names}")
    for s in sources:
        if not s.name or "/" in s.name:
            raise ValueError(f"bad source name {s.name!r}")
        if s.min_chars < 0:
            raise ValueError(f"{s.name}: min_chars must be >= 0")
        if s.cap_mib <= 0:
            raise ValueError(f"{s.name}: cap_mib must be positive")
        if s.language_policy not in LANGUAGE_POLICIES:
            raise ValueError(f"{s.name}: language_policy must be one of {LANGUAGE_POLICIES}")
        if s.check_license and not s.allowed_licenses:
            raise ValueError(f"{s.name}: license check is on but the allow-list is empty")
        if s.vocab_size < 261:
            raise ValueError(f"{s.name}: vocab_size must cover the 5 special tokens and 256 bytes")
    return sources


def source(name: str, sources=DEFAULT_SOURCES) -> SourceSpec:
    for s in sources:
        if s.name == name:
            return s
    raise KeyError(name)
