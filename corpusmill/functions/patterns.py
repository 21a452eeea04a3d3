"""Fixed patterns and word lists used by the quality gates and the tokenizer.

Every pattern is written for Java regular expressions, which is what Spark's
``rlike``, ``regexp_count``, ``regexp_replace`` and ``regexp_extract_all``
use, so all matching runs inside the JVM.
"""

# Whitespace as Python's ``str.isspace`` defines it (29 code points):
# U+0009-000D, U+001C-0020, U+0085, U+00A0, U+1680, U+2000-200A, U+2028,
# U+2029, U+202F, U+205F, U+3000.  Java's ``\s`` misses most of these, so the
# class body is spelled out and used inside ``[...]``.  Single characters
# below U+0100 are looked up in one table; ranges would be compared in turn.
_NARROW = r"\x09\x0A\x0B\x0C\x0D\x1C\x1D\x1E\x1F\x20\x85\xA0"
_WIDE = r"\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
WS = _NARROW + _WIDE

# One whitespace character; usual letters are ruled out by one comparison.
SPACE = rf"[{_NARROW}[\x{{1680}}-\x{{3000}}&&[{_WIDE}]]]"

# Any other character.  A negated class compares each character with every range;
# here the usual ones, printable ASCII, are found first.
NOT_WS = f"[!-~[^{WS}]]"

# Whitespace as a plain string, for ``btrim``.
BLANKS = "".join(map(chr, (
    *range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))

# Line breaks as Python's ``str.splitlines`` defines them (CRLF counts once).
LINE_BREAK = r"\r\n|[\n\x0B\x0C\r\x1C\x1D\x1E\x85\x{2028}\x{2029}]"

# ASCII control characters removed by text normalization.
CONTROL_CHARS = r"[\x00-\x08\x0B\x0C\x0E-\x1F\x7F]"

# Copyright markers, matched anywhere, ignoring case.
COPYRIGHT = r"(?i)copyright|©|all rights reserved"

# Personal-data patterns, each counted on its own (one span may count twice).
# A word character is a letter, a number or an underscore; a word boundary is
# a point where word-ness changes, with the ends of the text counting as
# non-word.  Digits are Unicode decimal digits.
WORD_CHAR = r"[\p{L}\p{N}_]"
BOUNDARY = r"(?:(?<=" + WORD_CHAR + r")(?!" + WORD_CHAR + r")|(?<!" + WORD_CHAR + r")(?=" + WORD_CHAR + r"))"
_D = r"\p{Nd}"
# Where a pattern starts or ends with a digit (a word character), the boundary
# there is just "no word character on the other side".
_NOT_BEFORE_WORD = "(?!" + WORD_CHAR + ")"
# What stands before the first digit is looked at after it, because few characters are digits.
_FIRST_DIGIT = _D + "(?<!" + WORD_CHAR + _D + ")"
PII_PATTERNS = {
    "ssn_dash": _FIRST_DIGIT + _D + "{2}-" + _D + "{2}-" + _D + "{4}" + _NOT_BEFORE_WORD,
    "ssn_space": _FIRST_DIGIT + _D + "{2}[" + WS + "]" + _D + "{2}[" + WS + "]" + _D + "{4}" + _NOT_BEFORE_WORD,
    "email": BOUNDARY + r"(?i)[A-Z0-9._%+-]++@[A-Z0-9.-]+\.[A-Z]{2,}" + _NOT_BEFORE_WORD,
    "phone": _FIRST_DIGIT + _D + "{2}[-.]?" + _D + "{3}[-.]?" + _D + "{4}" + _NOT_BEFORE_WORD,
}

# Keywords that mark a token as source code (34 entries).
CODE_KEYWORDS = (
    "def", "class", "return", "import", "from", "if", "else", "elif",
    "for", "while", "try", "except", "public", "private", "interface",
    "function", "#include", "namespace", "let", "const", "var",
    "switch", "case", "break", "continue", "new", "delete", "template",
    "using", "struct", "enum", "package", "println", "printf",
)
# Token prefixes that also count as code keywords.
CODE_KEYWORD_PREFIXES = ("#!", "//", "/*")

# Punctuation counted by the code detector: ASCII punctuation except ! $ ? @ ^ ~.
CODE_PUNCT = r"""[{}()\[\];=<>:"'#/*.,+\-_%&|`\\]"""
# A line indented by two or more spaces or tabs.
CODE_INDENT = r"^[ \t]{2,}"
# Code tokens: start with a letter or _ # / * !, continue with those, digits, - or .
CODE_TOKEN = r"[a-z_#/*!][a-z0-9_#/*!\-.]*"

# Byte-level BPE pre-token pattern (contractions, letters, numbers, other
# symbols, trailing whitespace, whitespace).
PRETOKEN = (
    r"(?U)'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# Special tokens that open every trained vocabulary, in id order.
SPECIAL_TOKENS = ("<s>", "</s>", "<pad>", "<unk>", "<mask>")
