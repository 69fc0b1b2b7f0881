"""starloom: a PySpark library that turns a raw retail invoice feed into a tested star schema.

Layers:

* ``sources``   - readers and writers for the raw feed and the stored tables.
* ``functions`` - Column expressions: text cleaning, numeral and time parsing, calendar parts.
* ``operators`` - reusable DataFrame -> DataFrame building blocks (deduplication, dense keys,
  point-in-time joins, slowly changing dimensions, data-quality checks, profiling, sketches).
* ``plans``     - the retail warehouse composed from the operators: staging, dimensions, the
  order-line fact, the monthly mart, reports and the nightly load.
* ``streaming`` - Structured Streaming versions of the staging and daily sales jobs.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
