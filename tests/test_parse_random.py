"""Random texts parsed by Spark and by the DuckDB statement of the same rules agree."""

from __future__ import annotations

import duckdb
from hypothesis import given, settings
from hypothesis import strategies as st

from starloom.plans.staging import parse_lines
from tests.conftest import _key, _norm
from tests.feeds import feed

# Characters that make numerals, dates and padding, including no-break and ideographic spaces.
ALPHABET = "0123456789.-+eE :/ 　\tabc"
texts = st.one_of(st.none(), st.text(alphabet=ALPHABET, max_size=22))
dates = st.one_of(
    texts,
    st.builds(
        lambda y, m, d, h, mi, s, form: form.format(y=y, m=m, d=d, h=h, mi=mi, s=s),
        st.integers(1990, 2030), st.integers(0, 13), st.integers(0, 32), st.integers(0, 25),
        st.integers(0, 61), st.integers(0, 61),
        st.sampled_from(["{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}:{s:02d}", "{y:04d}-{m:02d}-{d:02d} {h:02d}:{mi:02d}",
                         "{y:04d}-{m:02d}-{d:02d}", " {y:04d}-{m:02d}-{d:02d}　", "{d:02d}/{m:02d}/{y:04d} {h:02d}:{mi:02d}"]),
    ),
)
rows = st.lists(st.tuples(texts, texts, texts, texts, dates, texts, texts, texts), min_size=1, max_size=40)

SQL = """
WITH cleaned AS (
    SELECT nullif(regexp_replace(v, '^\\p{Zs}+|\\p{Zs}+$', '', 'g'), '') AS t, d,
           nullif(regexp_replace(d, '^\\p{Zs}+|\\p{Zs}+$', '', 'g'), '') AS dt
    FROM lines
)
SELECT t,
       TRY_CAST(TRY_CAST(t AS DECIMAL(38, 0)) AS INTEGER),
       TRY_CAST(t AS DECIMAL(18, 2)),
       TRY_CAST(round_even(TRY_CAST(t AS DOUBLE), 0) AS BIGINT),
       CASE WHEN regexp_full_match(dt, '\\d{4}-\\d{2}-\\d{2}( ([01]\\d|2[0-3]):[0-5]\\d(:[0-5]\\d)?)?')
            THEN try_strptime(dt, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%d %H:%M', '%Y-%m-%d']) END
FROM cleaned
"""


@settings(max_examples=8, deadline=None)
@given(rows)
def test_parsing_agrees_with_duckdb(spark, rows):
    # The invoice, quantity, price and customer columns all carry the same text, so one text
    # drives every parser; the invoice column shows the cleaned text itself.
    lines = feed(spark, [(r[0], r[1], r[2], r[0], r[4], r[0], r[0], r[7]) for r in rows])
    parsed = parse_lines(lines).select("invoice_no", "quantity", "unit_price", "customer_id", "invoice_timestamp")
    got = sorted((tuple(_norm(v) for v in r) for r in parsed.collect()), key=_key)
    con = duckdb.connect()
    con.execute("CREATE TABLE lines (v VARCHAR, d VARCHAR)")
    con.executemany("INSERT INTO lines VALUES (?, ?)", [(r[0], r[4]) for r in rows])
    want = sorted((tuple(_norm(v) for v in r) for r in con.execute(SQL).fetchall()), key=_key)
    assert sorted(map(str, got)) == sorted(map(str, want))
