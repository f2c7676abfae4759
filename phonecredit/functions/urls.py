"""Resolving links against the page they stand on, as RFC 3986 section 5.2 says."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# scheme, //authority, path, ?query and #fragment of a reference (RFC 3986,
# appendix B); the parts keep their marks, so an empty part differs from none.
_PARTS = r"(?s)\A([A-Za-z][A-Za-z0-9+.-]*:)?(//[^/?#]*)?([^?#]*)(\?[^#]*)?(#.*)?\z"
_SCHEME, _AUTHORITY, _PATH, _QUERY = 1, 2, 3, 4


def _part(url: Column, number: int) -> Column:
    return F.regexp_extract(url, _PARTS, number)


def without_dot_segments(path: Column) -> Column:
    """A path with its ``.`` and ``..`` steps carried out."""
    path = F.regexp_replace(path, r"\A(\.\.?/)+|\A\.\.?\z", "")
    path = F.regexp_replace(path, r"(/\.\.?)\z", "$1/")  # a step at the end leaves a folder
    steps = F.regexp_extract_all(path, F.lit(r"(?s)(/[^/]*|\A[^/]+)"), 1)

    def walk(done: Column, step: Column) -> Column:
        return (F.when(step == "/.", done)
                .when(step == "/..", F.regexp_replace(done, r"/?[^/]*\z", ""))
                .otherwise(F.concat(done, step)))

    return F.when(F.instr(path, "/.") == 0, path).otherwise(F.aggregate(steps, F.lit(""), walk))


def resolved_link(link: Column, page: Column) -> Column:
    """The absolute target of ``link`` on ``page``, without its fragment."""
    scheme, authority, path, query = (_part(link, n) for n in (_SCHEME, _AUTHORITY, _PATH, _QUERY))
    own, bare = (scheme != "") | (authority != ""), path == ""
    page_path = _part(page, _PATH)
    folder = F.when((_part(page, _AUTHORITY) != "") & (page_path == ""), F.lit("/")) \
        .otherwise(F.regexp_replace(page_path, r"[^/]*\z", ""))
    full_path = (F.when(~own & bare, page_path)
                 .when(own | path.startswith("/"), without_dot_segments(path))
                 .otherwise(without_dot_segments(F.concat(folder, path))))
    return F.concat(F.when(scheme != "", scheme).otherwise(_part(page, _SCHEME)),
                    F.when(own, authority).otherwise(_part(page, _AUTHORITY)), full_path,
                    F.when(own | ~bare | (query != ""), query).otherwise(_part(page, _QUERY)))
