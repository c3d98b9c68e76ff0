"""Text folding as Spark column expressions.

Everything here stays inside the JVM: Unicode normalisation goes through ICU
(bundled with Spark) via ``reflect``, and transliteration is one ``translate``
plus a few literal replacements, so whole-stage codegen keeps these in line.
"""

from __future__ import annotations

import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F


def _latin_base_letters() -> tuple[str, str]:
    """Map each precomposed Latin letter of U+00C0-U+024F to its ASCII base letter.

    Built from the Unicode canonical decomposition: a letter whose decomposition
    starts with an ASCII letter followed by combining marks maps to that letter.
    """
    src, dst = [], []
    for cp in range(0x00C0, 0x0250):
        ch = chr(cp)
        dec = unicodedata.normalize("NFD", ch)
        if len(dec) > 1 and dec[0].isascii() and dec[0].isalpha():
            src.append(ch)
            dst.append(dec[0])
    # Latin letters with a stroke or other mark that Unicode does not decompose.
    for ch, base in zip("ØøĐđŁłĦħŦŧı", "OoDdLlHhTti"):
        src.append(ch)
        dst.append(base)
    return "".join(src), "".join(dst)


_TRANSLATE_FROM, _TRANSLATE_TO = _latin_base_letters()

# Letters and signs that become several ASCII characters.
MULTI_LETTER = [("Œ", "OE"), ("œ", "oe"), ("Æ", "AE"), ("æ", "ae"), ("ß", "ss"), ("€", "EUR"), ("°", "deg")]


def icu_normalize(c: Column, form: str) -> Column:
    """Unicode normalisation form NFC, NFD, NFKC or NFKD of a string column; null stays null."""
    method = "compose" if form in ("NFC", "NFKC") else "decompose"
    compat = form in ("NFKC", "NFKD")
    # ICU rejects a null input; the call may be evaluated ahead of the guard
    # (common subexpressions are computed once per row), so it never sees one.
    normalized = F.call_function(
        "reflect", F.lit("com.ibm.icu.text.Normalizer"), F.lit(method), F.coalesce(c, F.lit("")), F.lit(compat)
    )
    return F.when(c.isNotNull(), normalized)


def transliterate(c: Column) -> Column:
    """Latin letters lose their diacritics (composed or decomposed); œ æ ß € ° spelled out.

    Any other non-ASCII character is removed.
    """
    # Decomposed first, so that a letter with several marks folds alike however it was typed.
    out = F.regexp_replace(icu_normalize(c, "NFD"), r"\p{M}+", "")
    out = F.translate(out, _TRANSLATE_FROM, _TRANSLATE_TO)
    for src, dst in MULTI_LETTER:
        out = F.replace(out, F.lit(src), F.lit(dst))
    return F.regexp_replace(out, r"[^\x00-\x7F]", "")


def identifier(c: Column) -> Column:
    """Free text to identifier form, the rule used for CSV headers and labels.

    In order: transliterate to ASCII; delete every character but letters, digits,
    '_' and white space; turn each white-space run into '_'; lower case. Nothing
    is trimmed, so ' Total ' becomes '_total_' and 'Sous-action' 'sousaction'.
    """
    out = transliterate(c)
    out = F.regexp_replace(out, r"[^A-Za-z0-9_\s]", "")
    out = F.regexp_replace(out, r"\s+", "_")
    return F.lower(out)


def fold_accents(c: Column) -> Column:
    """NFKD, combining marks removed, lower case: for accent- and case-blind search."""
    return F.lower(F.regexp_replace(icu_normalize(c, "NFKD"), r"\p{M}+", ""))


def label_key(c: Column) -> Column:
    """NFC, trimmed, white-space runs collapsed to one space, lower case."""
    return F.lower(F.trim(F.regexp_replace(icu_normalize(c, "NFC"), r"\s+", " ")))


def siret_key(c: Column) -> Column:
    """Establishment number with every space removed."""
    return F.regexp_replace(c, r"\s", "")


def nonblank(c: Column) -> Column:
    """Null when the text is null or empty, else the text."""
    return F.when(c != F.lit(""), c)
