"""Native string expressions for names, titles, lists and markup.

Every function here returns a ``Column`` built from JVM-side functions, so it
stays inside whole-stage code generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ludolake.functions.common import col_of

#: Legal forms removed from company names, as whole tokens.
LEGAL_FORMS = ["Inc", "Ltd", "LLC", "GmbH", "Co", "S.A.", "SA", "S.L.", "A/S", "S.r.l.", "SRL", "GbR"]

#: Porting-platform suffixes dropped from the end of one studio name.
PLATFORM_SUFFIXES = ["(Mac)", "(Linux)", "(Mac/Linux)"]

#: The trademark sign as it reads after a UTF-8 / Windows-1252 mix-up.
TRADEMARK_MOJIBAKE = "â„¢"

TRADEMARK = "™"
REGISTERED = "®"
NO_BREAK_SPACE = " "


def _quote(text: str) -> str:
    """Escape regular-expression metacharacters of a literal."""
    return "".join("\\" + ch if ch in r".^$*+?()[]{}|\/" else ch for ch in text)


def _legal_form_pattern() -> str:
    # Longest forms first so "S.A." wins over "SA"; a token is delimited by
    # start, end, white space or a comma; an optional dot may follow.
    forms = sorted(LEGAL_FORMS, key=len, reverse=True)
    alternatives = "|".join(_quote(f) for f in forms)
    return r"(?iuU)\s*,?\s*(?<![^\s,])(?:" + alternatives + r")\.?(?![^\s,])"


LEGAL_FORM_PATTERN = _legal_form_pattern()

#: The legacy cleaning's removals, in order, as case-insensitive substrings
#: (so ``Sandbox`` loses its ``Sa``); used only with ``faithful=True``.
FAITHFUL_NAME_REMOVALS = [",Ltd.", ", Ltd.", "Ltd.", "Ltd", ", LLC,", ", LLC", ",LLC", "LLC", "LLC.", "GmbH",
                          ",Co.", "Co.", ",Inc", ",Inc.", ", Inc.", ", Inc", "Inc.,", "Inc.", "S.A.", "SA", "S.L.",
                          "A/S", "S.r.l.", "SRL", "GbR", "™", "®", '"']
UNICODE_TRIM_PATTERN = r"(?U)^\s+|\s+$"


def unicode_trim(c) -> Column:
    """Trim every kind of Unicode white space, including no-break spaces and tabs."""
    return F.regexp_replace(col_of(c), UNICODE_TRIM_PATTERN, "")


def clean_company_name(c, faithful: bool = False) -> Column:
    """Name rule: drop legal forms as whole tokens, signs and quotes, then trim.

    ``faithful=True`` applies the legacy ordered substring removals instead.
    """
    if faithful:
        x = col_of(c)
        for literal in FAITHFUL_NAME_REMOVALS:
            x = F.regexp_replace(x, "(?iu)" + _quote(literal), "")
        return unicode_trim(x)
    x = F.regexp_replace(col_of(c), LEGAL_FORM_PATTERN, "")
    x = F.regexp_replace(x, "[" + TRADEMARK + REGISTERED + '"]', "")
    return unicode_trim(x)


def cut_at_marker(c) -> Column:
    """Keep the text before the first ``[`` and then before the first ``(``."""
    return F.substring_index(F.substring_index(col_of(c), "[", 1), "(", 1)


def clean_title(c) -> Column:
    """Title rule: drop trademark and registered signs (also as mojibake), no-break spaces to spaces, trim."""
    x = F.replace(col_of(c), F.lit(TRADEMARK_MOJIBAKE), F.lit(""))
    x = F.regexp_replace(x, "[" + TRADEMARK + REGISTERED + "]", "")
    x = F.replace(x, F.lit(NO_BREAK_SPACE), F.lit(" "))
    return unicode_trim(x)


def _platform_suffix_pattern() -> str:
    alternatives = "|".join(_quote(s) for s in sorted(PLATFORM_SUFFIXES, key=len, reverse=True))
    return r"(?U)\s*(?:" + alternatives + r")\s*$"


PLATFORM_SUFFIX_PATTERN = _platform_suffix_pattern()


def slot_items(c, faithful: bool = False) -> Column:
    """Slot rule as an array: name rule on the list text, split on commas, trim,
    drop a trailing platform suffix; empty items become null."""
    cleaned = clean_company_name(c, faithful)
    items = F.split(cleaned, ",")

    def fix(item: Column) -> Column:
        t = unicode_trim(F.regexp_replace(unicode_trim(item), PLATFORM_SUFFIX_PATTERN, ""))
        return F.when(F.length(t) > 0, t)

    return F.transform(items, fix)


def slots(c, prefix: str, n: int = 3, faithful: bool = False) -> list[Column]:
    """The first ``n`` items of the slot rule as columns ``prefix1..prefixN``."""
    arr = slot_items(c, faithful)
    return [F.try_element_at(arr, F.lit(i)).alias(f"{prefix}{i}") for i in range(1, n + 1)]


def array_slots(arr, prefix: str, n: int = 3) -> list[Column]:
    """The first ``n`` elements of an array column as ``prefix1..prefixN``; absent or empty is null."""
    a = col_of(arr)
    out = []
    for i in range(1, n + 1):
        v = F.try_element_at(a, F.lit(i))
        out.append(F.when(F.length(v) > 0, v).alias(f"{prefix}{i}"))
    return out


def genre_flags(g1, g2, action: str = "Action", adventure: str = "Adventure") -> list[Column]:
    """Exclusive action / adventure / action-and-adventure flags from two genres; never null."""
    a, b = col_of(g1), col_of(g2)
    has_action = a.eqNullSafe(F.lit(action)) | b.eqNullSafe(F.lit(action))
    has_adventure = a.eqNullSafe(F.lit(adventure)) | b.eqNullSafe(F.lit(adventure))
    return [
        (has_action & ~has_adventure).alias("action"),
        (has_adventure & ~has_action).alias("adventure"),
        (has_action & has_adventure).alias("action_and_adventure"),
    ]


def exactly_one_is(g1, g2, value: str) -> Column:
    """True when exactly one of two columns equals ``value`` (nulls count as different)."""
    return col_of(g1).eqNullSafe(F.lit(value)) != col_of(g2).eqNullSafe(F.lit(value))


def join_labels(a, b) -> Column:
    """``a,b``; ``a`` alone when ``b`` is null; null when ``a`` is null."""
    a, b = col_of(a), col_of(b)
    return F.when(a.isNotNull(), F.concat_ws(",", a, b))


TAG_PATTERN = r"<[^>]*>"

#: Legacy markup removals, applied in order as case-insensitive literals:
#: the list used for requirements, and the additions used for descriptions and languages.
LEGACY_TAGS = ["<br>", "</br>", "<br />", "<li>", "</li>", "<p>", "</p>", "<strong>", "</strong>",
               '<ul class="bb_ul">', "</ul>", '<h2 class="bb_tag">', "</h2>"]
LEGACY_TEXT_TAGS = ["<a href=", "<img src=", "<h1>", "</h1>", "<i>", "</i>", "<a>", "</a>"]


def _remove_literals(c: Column, literals) -> Column:
    for literal in literals:
        c = F.regexp_replace(c, "(?i)" + _quote(literal), "")
    return c


def strip_tags(c, faithful: bool = False) -> Column:
    """Remove every tag from ``<`` to the next ``>``; entities stay as written.

    ``faithful=True`` removes only the legacy tag list, which leaves link and
    image attributes behind.
    """
    if faithful:
        return _remove_literals(col_of(c), LEGACY_TAGS + LEGACY_TEXT_TAGS)
    return F.regexp_replace(col_of(c), TAG_PATTERN, "")


def strip_requirements(c, faithful: bool = False) -> Column:
    """Tags removed, and carriage returns, line feeds and tabs too."""
    stripped = _remove_literals(col_of(c), LEGACY_TAGS) if faithful else strip_tags(c)
    return F.regexp_replace(stripped, "[\r\n\t]", "")


def strip_languages(c, faithful: bool = False) -> Column:
    """Tags removed; each audio-support star becomes one space."""
    return F.replace(strip_tags(c, faithful), F.lit("*"), F.lit(" "))


def parse_list_literal(c, element_type: str = "string") -> Column:
    """Parse a list literal such as ``['A', 'B']`` or ``[28, 12]`` into an array.

    Single-quoted items are accepted by the JSON reader; ``\\xNN`` escapes of a
    Python repr are rewritten to ``\\u00NN`` first.  Unparsable text gives null.
    """
    text = F.regexp_replace(col_of(c), r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    return F.from_json(text, f"array<{element_type}>", {"allowSingleQuotes": "true", "mode": "PERMISSIVE"})


def parse_description_list(c) -> Column:
    """``[{'id': 2, 'description': 'X'}, ...]`` becomes the array of descriptions."""
    text = F.regexp_replace(col_of(c), r"\\x([0-9a-fA-F]{2})", r"\\u00$1")
    parsed = F.from_json(text, "array<struct<description:string>>", {"allowSingleQuotes": "true"})
    return F.transform(parsed, lambda e: e["description"])


def id_after(c, marker: str = "/app/") -> Column:
    """The digits right after ``marker`` in a URL, as a long; null when absent."""
    digits = F.regexp_extract(col_of(c), _quote(marker) + r"(\d+)", 1)
    return F.when(F.length(digits) > 0, digits.try_cast("bigint"))


def slugify_title(c) -> Column:
    """Lower case; trademark to ``tm``, registered to ``r``, spaces to ``-``;
    colons, ``!`` and apostrophes removed; then ``---`` to ``-``."""
    x = F.lower(col_of(c))
    x = F.replace(x, F.lit(TRADEMARK), F.lit("tm"))
    x = F.replace(x, F.lit(REGISTERED), F.lit("r"))
    x = F.replace(x, F.lit(" "), F.lit("-"))
    x = F.regexp_replace(x, "[:!']", "")
    return F.replace(x, F.lit("---"), F.lit("-"))


def nullif_empty(c) -> Column:
    """Null for an empty string, the value otherwise."""
    c = col_of(c)
    return F.when(F.length(c) > 0, c)
