"""Property tests: packed records decode to what was packed, and the price
rules agree with plain Python on arbitrary text."""

import datetime as dt
import struct

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from phonecredit.operators import blacklist as ops
from phonecredit.operators.catalogue import avg_price_by_model

# Ten bytes of UTF-8: k two-byte Cyrillic letters and 10 - 2k ASCII characters.
PHONE = st.integers(0, 5).flatmap(lambda k: st.tuples(
    st.text(alphabet=st.characters(min_codepoint=0x410, max_codepoint=0x44F), min_size=k, max_size=k),
    st.text(alphabet=st.characters(min_codepoint=32, max_codepoint=126), min_size=10 - 2 * k,
            max_size=10 - 2 * k))).map(lambda parts: parts[1][:3] + parts[0] + parts[1][3:])
WHEN = st.datetimes(min_value=dt.datetime(1, 1, 1), max_value=dt.datetime(9999, 12, 31, 23, 59, 59)) \
    .map(lambda d: d.replace(microsecond=0))
RECORD = st.tuples(st.integers(0, 2 ** 32 - 1), PHONE, WHEN)


def _pack(ident: int, phone: str, when: dt.datetime) -> bytes:
    return (struct.pack(">I", ident) + phone.encode("utf-8") + struct.pack("<H", when.year)
            + bytes([when.month, when.day, when.hour, when.minute, when.second]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(RECORD, min_size=1, max_size=60), st.integers(0, 20))
def test_pack_then_decode(spark, records, tail):
    content = b"".join(_pack(*r) for r in records) + b"\x01" * tail
    dumps = spark.createDataFrame([("f", dt.datetime(2026, 1, 1), content)],
                                  "file string, written_at timestamp, content binary")
    got = [(r.id, r.phone, r.datetime) for r in ops.unpack_blacklist(dumps).orderBy("record_index").collect()]
    assert got[: len(records)] == records
    assert len(got) == len(content) // 21


def _plain_price(text):
    import re
    if text is None or not re.fullmatch(r"-?[0-9]+(\.[0-9]+)?", text):
        return None
    return float(text)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.text(alphabet="0123456789.- x", max_size=8),
                          st.integers(-10 ** 6, 10 ** 6).map(str)), min_size=1, max_size=40))
def test_mean_price_matches_plain_python(spark, prices):
    offers = spark.createDataFrame([("f", "Acme One", p, "s", None, None) for p in prices],
                                   "harvest_file string, title string, price string, seller string, "
                                   "ram string, memory string")
    row = avg_price_by_model(offers).first()
    counted = [v for v in map(_plain_price, prices) if v is not None]
    assert row.offers == len(prices) and row.priced == len(counted)
    if counted:
        mean = sum(counted) / len(counted)
        # Summation order may move a mean that sits on an integer by one ulp,
        # which truncation can turn into a difference of one.
        allowed = {int(mean + d) for d in (-1e-6, 0.0, 1e-6)}
        allowed = {v if -2 ** 31 <= v < 2 ** 31 else None for v in allowed}
        assert row.price in allowed
    else:
        assert row.price is None
