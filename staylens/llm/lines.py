"""Line-first cleaning: drop bad lines, then texts that lose too much.

Every line is judged alone.  A line fails when no sentence ends in it, or when it
is a navigation bar, is boilerplate, shouts, is littered with symbols, repeats
a few words over and over, or has already occurred in the text.  The text is
rejected when the lines that stay hold less than ``min_share`` of its words.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from staylens.llm.texts import per_text, words

_SENTENCE_ENDS = (".", "!", "?", "…", "。", "！", "？", ":", ";", '."', '!"', '?"', ".”", "!”", "?”", ".)", ".»")
_SEPARATORS = {b"|", b">", b"\xc2\xbb", b"\xe2\x80\xa2", b"\xc2\xb7", b"/"}
_SYMBOLS = b"#*$%&|<>"
# Lower-case phrases of page furniture in English, German, French and Spanish.
_BOILERPLATE = tuple(
    phrase.encode()
    for phrase in (
        "all rights reserved",
        "accept cookies",
        "uses cookies",
        "cookie policy",
        "privacy policy",
        "terms of service",
        "terms of use",
        "enable javascript",
        "click here",
        "skip to content",
        "sign in to",
        "subscribe to our newsletter",
        "alle rechte vorbehalten",
        "cookies akzeptieren",
        "verwendet cookies",
        "datenschutzerklärung",
        "nutzungsbedingungen",
        "javascript aktivieren",
        "hier klicken",
        "zum inhalt springen",
        "newsletter abonnieren",
        "tous droits réservés",
        "accepter les cookies",
        "utilise des cookies",
        "politique de confidentialité",
        "conditions d'utilisation",
        "activer javascript",
        "cliquez ici",
        "aller au contenu",
        "abonnez-vous à notre newsletter",
        "todos los derechos reservados",
        "aceptar cookies",
        "utiliza cookies",
        "política de privacidad",
        "condiciones de uso",
        "active javascript",
        "haga clic aquí",
        "saltar al contenido",
        "suscríbase a nuestro boletín",
    )
)

VERDICT = StructType(
    [
        StructField("n_words", LongType()),
        StructField("word_chars", LongType()),
        StructField("n_symbols", LongType()),
        StructField("n_dup_lines", LongType()),
        StructField("n_repeat_words", LongType()),
        StructField("kept_words", LongType()),
        StructField("clean_text", StringType()),
    ]
)


def line_fault(line: bytes) -> str | None:
    """The rule that a line with at least one word breaks, or None."""
    tokens = line.split()
    n = len(tokens)
    if sum(t in _SEPARATORS for t in tokens) * 5 >= n and n > 1:
        return "navigation"
    if (len(line) - len(line.translate(None, _SYMBOLS))) * 3 > n:
        return "symbols"
    lowered = line.lower()
    if any(phrase in lowered for phrase in _BOILERPLATE):
        return "boilerplate"
    text = line.decode("utf-8", "replace").strip()
    if n >= 4 and sum(map(str.isupper, text.split())) * 2 > n:
        return "shouting"
    if n >= 12 and len(set(tokens)) * 3 < n:
        return "repetition"
    if not text.endswith(_SENTENCE_ENDS) and not any(end in text for end in (". ", "! ", "? ")):
        return "punctuation"
    return None


def repeated_window_words(tokens: list[bytes], size: int = 3) -> int:
    """How many words lie in a window of ``size`` words found twice or more."""
    windows = list(zip(*(tokens[i:] for i in range(size))))
    first: dict[tuple, int] = {}
    if len(set(windows)) == len(windows):
        return 0
    covered = bytearray(len(tokens))
    mark = b"\x01" * size
    for i, window in enumerate(windows):
        earlier = first.setdefault(window, i)
        if earlier != i:
            covered[earlier : earlier + size] = mark
            covered[i : i + size] = mark
    return covered.count(1)


def measure(text: bytes | None) -> tuple:
    """Counts of one text and what is left of it after the line rules."""
    text = text or b""
    tokens = words(text)
    seen: set[bytes] = set()
    kept: list[bytes] = []
    repeats = kept_words = 0
    for line in text.split(b"\n"):
        n = len(line.split())
        if not n:
            continue
        if line in seen:
            repeats += 1
            continue
        seen.add(line)
        if line_fault(line) is None:
            kept.append(line)
            kept_words += n
    return (
        len(tokens),
        len(b"".join(tokens).decode("utf-8", "replace")),
        len(text) - len(text.translate(None, _SYMBOLS)),
        repeats,
        repeated_window_words(tokens),
        kept_words,
        b"\n".join(kept).decode("utf-8", "replace"),
    )


def _fields(with_text: bool):
    def value_of(text):
        row = measure(text)
        return dict(zip(VERDICT.names, row if with_text else (*row[:-1], None)))

    return lambda: value_of


def line_report(text: Column, with_text: bool = True) -> Column:
    """A struct of the counts in ``VERDICT`` and, if wanted, the cleaned text.

    A null or empty text has zero counts and an empty clean text.
    """
    return per_text(VERDICT, _fields(with_text))(text)


def passes(report: Column, min_share: float = 0.5) -> Column:
    """Whether a text with this report keeps at least ``min_share`` of its words."""
    return (report["n_words"] > 0) & (report["kept_words"] >= F.lit(min_share) * report["n_words"])
