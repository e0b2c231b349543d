"""HTML helpers: plain text, section titles, links and URL parameters.

Descriptions on the old platform are HTML.  Turning them into plain text
needs an HTML parser (tags removed, character references decoded), which
Spark does not have; that part runs as one Arrow-batched pandas UDF over the
standard library parser.  Everything else (titles, link lists, parameters)
is built from Spark expressions.
"""

from __future__ import annotations

import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from trasloco.functions.text import col_of, strip_ws

TITLE_CUT = 100

# The UDF below and its helpers are shipped to the Python workers by value,
# so workers need only the standard library and pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class _TextCollector(HTMLParser):
    """Collects the document text and the text of every <strong> element."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.text: list[str] = []
        self.strongs: list[list[str]] = []
        self._open_strong: list[int] = []

    def handle_starttag(self, tag, attrs):
        if tag == "strong":
            self.strongs.append([])
            self._open_strong.append(len(self.strongs) - 1)

    def handle_endtag(self, tag):
        if tag == "strong" and self._open_strong:
            self._open_strong.pop()

    def handle_data(self, data):
        self.text.append(data)
        for i in self._open_strong:
            self.strongs[i].append(data)


def _parts(html: str | None) -> tuple[str | None, str | None]:
    if html is None:
        return None, None
    p = _TextCollector()
    p.feed(html)
    p.close()
    strong = None
    for pieces in p.strongs:
        s = "".join(pieces)
        if s.strip():
            strong = s
            break
    return "".join(p.text), strong


_PARTS_TYPE = StructType([StructField("text", StringType()), StructField("strong", StringType())])


@F.pandas_udf(_PARTS_TYPE)
def html_parts(s: pd.Series) -> pd.DataFrame:
    """struct(text, strong): the plain text of the HTML and the text of its
    first <strong> element that is not blank (null if none)."""
    rows = [_parts(v) for v in s.tolist()]
    return pd.DataFrame(rows, columns=["text", "strong"], dtype=object)


def html_text(c: Column | str) -> Column:
    """Plain text of HTML: tags removed, character references decoded."""
    return html_parts(col_of(c))["text"]


def section_title(c: Column | str) -> Column:
    """Title of an HTML text: its first non-blank <strong> text cut to 100
    characters, else its plain text cut to 100 characters plus '...';
    then trimmed.  Null stays null."""
    parts = html_parts(col_of(c))
    t = F.coalesce(
        F.substring(parts["strong"], 1, TITLE_CUT),
        F.concat(F.substring(parts["text"], 1, TITLE_CUT), F.lit("...")),
    )
    return strip_ws(t)


def diary_title(c: Column | str) -> Column:
    """Title of a diary programme: first non-blank <strong> text, else plain
    text cut to 100 characters plus '...'; trimmed, then cut to 100."""
    parts = html_parts(col_of(c))
    t = F.coalesce(parts["strong"], F.concat(F.substring(parts["text"], 1, TITLE_CUT), F.lit("...")))
    return F.substring(strip_ws(t), 1, TITLE_CUT)


def decode_basic_entities(c: Column | str) -> Column:
    """Decode the XML character references (&lt; &gt; &quot; &#39; &apos; &amp;)."""
    c = col_of(c)
    for ent, ch in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&apos;", "'")):
        c = F.replace(c, F.lit(ent), F.lit(ch))
    return F.replace(c, F.lit("&amp;"), F.lit("&"))


# href value of an <a> element, quoted with " or ' or unquoted.
_HREF = r"""(?is)<a(?=[\s>])[^>]*?\shref\s*=\s*("[^"]*"|'[^']*'|[^\s>"']+)"""


def anchor_hrefs(c: Column | str) -> Column:
    """Array of the href values of <a> elements, in document order, with
    quotes removed and '&amp;' read as '&'.  <a> elements without href are
    skipped; null HTML gives an empty array."""
    raw = F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(_HREF), 1)
    return F.transform(raw, lambda h: decode_basic_entities(F.regexp_replace(h, r"""^["']|["']$""", "")))


def url_param(url: Column | str, name: str) -> Column:
    """Value of a query parameter (case-sensitive name), null when absent or empty."""
    v = F.regexp_extract(col_of(url), rf"[?&]{name}=([^&#]*)", 1)
    return F.when(v != F.lit(""), v)


def anchor_hrefs_raw(c: Column | str) -> Column:
    """Array of the href values of <a> elements exactly as written in the HTML,
    quotes and entities included, so that a value can be replaced in place
    without touching a longer address that starts with it."""
    return F.regexp_extract_all(F.coalesce(col_of(c), F.lit("")), F.lit(_HREF), 1)


def unquote_href(raw: Column) -> Column:
    """An href value as written, without its quotes and with entities decoded."""
    return decode_basic_entities(F.regexp_replace(raw, r"""^["']|["']$""", ""))


# Links embedded in section texts, recognised by the path part of their
# address and tried in this order: wiki pages (dropped), questionnaires (their
# id token is kept), the community diary (stands for every file of the
# community), and content modules (their file id is kept).
LINK_ROUTES = [
    ("wiki", "/Wiki/"),
    ("wiki", "/wiki/"),
    ("questionnaire", "/questionari"),
    ("diary", "/modules/communitydiary"),
    ("module", "/Modules/"),
]
# Players whose links carry the file id in a parameter of their own; other
# module links carry it in idFile.
PLAYER_FILE_PARAMS = [("GenericPlayerInline", "fileId"), ("ScormPlayerLoader", "FileID"), ("File.repository", "FileID")]


def _route_kind(h: Column) -> Column:
    kind = None
    for name, marker in LINK_ROUTES:
        kind = F.when(h.contains(marker), F.lit(name)) if kind is None else kind.when(h.contains(marker), F.lit(name))
    return kind


def _module_file_id(h: Column) -> Column:
    fid = None
    for player, param in PLAYER_FILE_PARAMS:
        v = url_param(h, param)
        fid = F.when(h.contains(player), v) if fid is None else fid.when(h.contains(player), v)
    return fid.otherwise(url_param(h, "idFile"))


def routed_links(c: Column | str) -> Column:
    """Array of struct(kind, value) for the routed links of an HTML text, in
    document order: kind is wiki, questionnaire, diary or module; value is the
    questionnaire's id token (the first query parameter), the module's file id,
    or null.  Links of no route are left out."""
    kinds = F.transform(anchor_hrefs(c), lambda h: F.struct(_route_kind(h).alias("kind"), h.alias("href")))
    routed = F.transform(kinds, lambda r: F.struct(
        r["kind"].alias("kind"),
        F.when(r["kind"] == F.lit("questionnaire"), F.regexp_extract(r["href"], r"\?[^=&#]*=([^&#]*)", 1))
        .when(r["kind"] == F.lit("module"), _module_file_id(r["href"])).alias("value")))
    return F.filter(routed, lambda r: r["kind"].isNotNull())


def remove_routed_links(c: Column | str) -> Column:
    """The HTML with every routed <a> element (tag and content) removed."""
    marks = "|".join(m.replace(".", r"\.") for _, m in LINK_ROUTES)
    pattern = (r"""(?s)<(?i:a)(?=[\s>])[^>]*?\s(?i:href)\s*=\s*(?:"[^"]*(?:""" + marks + r""")[^"]*"|'[^']*(?:""" + marks
               + r""")[^']*'|[^\s>"']*(?:""" + marks + r""")[^\s>"']*)[^>]*>.*?</(?i:a)\s*>""")
    return F.regexp_replace(col_of(c), pattern, "")
