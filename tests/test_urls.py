"""Link resolution against the examples of RFC 3986, section 5.4, and a few more."""

from pyspark.sql import functions as F

from phonecredit.functions.urls import resolved_link

BASE = "http://a/b/c/d;p?q"
EXAMPLES = {
    "g:h": "g:h", "g": "http://a/b/c/g", "./g": "http://a/b/c/g", "g/": "http://a/b/c/g/", "/g": "http://a/g",
    "//g": "http://g", "?y": "http://a/b/c/d;p?y", "g?y": "http://a/b/c/g?y", "#s": "http://a/b/c/d;p?q",
    "g#s": "http://a/b/c/g", "g?y#s": "http://a/b/c/g?y", ";x": "http://a/b/c/;x", "g;x": "http://a/b/c/g;x",
    "g;x?y#s": "http://a/b/c/g;x?y", "": "http://a/b/c/d;p?q", ".": "http://a/b/c/", "./": "http://a/b/c/",
    "..": "http://a/b/", "../": "http://a/b/", "../g": "http://a/b/g", "../..": "http://a/", "../../": "http://a/",
    "../../g": "http://a/g", "../../../g": "http://a/g", "../../../../g": "http://a/g", "/./g": "http://a/g",
    "/../g": "http://a/g", "g.": "http://a/b/c/g.", ".g": "http://a/b/c/.g", "g..": "http://a/b/c/g..",
    "..g": "http://a/b/c/..g", "./../g": "http://a/b/g", "./g/.": "http://a/b/c/g/", "g/./h": "http://a/b/c/g/h",
    "g/../h": "http://a/b/c/h", "g;x=1/./y": "http://a/b/c/g;x=1/y", "g;x=1/../y": "http://a/b/c/y",
    "g?y/./x": "http://a/b/c/g?y/./x", "g?y/../x": "http://a/b/c/g?y/../x", "g#s/../x": "http://a/b/c/g",
    "http:g": "http:g", "http://x/a/b/../c?": "http://x/a/c?", "?": "http://a/b/c/d;p?", "//g//x/..": "http://g//",
    "a b\nc": "http://a/b/c/a b\nc",
}


def test_examples(spark):
    rows = spark.createDataFrame([(link, BASE) for link in EXAMPLES] + [("p/1", "http://host"), ("p/1", "http://h?q#f/x")],
                                 "link string, page string")
    got = {(r[0], r[1]): r[2] for r in rows.select("link", "page", resolved_link(F.col("link"), F.col("page"))).collect()}
    assert {link: got[link, BASE] for link in EXAMPLES} == EXAMPLES
    assert got["p/1", "http://host"] == "http://host/p/1" and got["p/1", "http://h?q#f/x"] == "http://h/p/1"
