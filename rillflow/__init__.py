"""rillflow: batch and streaming jobs over keyed pairs, text lines, sensor readings and
case reports, expressed as Spark DataFrame plans.

Subpackages:

- ``functions``: column expressions (tokenising, line parsing, rendering).
- ``operators``: DataFrame-to-DataFrame building blocks (tokenise, route, rolling aggregates).
- ``sources``: readers for tables, text folders, JDBC databases and message topics.
- ``sinks``: writers for text, CSV, JDBC upserts, message topics and key-value stores.
- ``plans``: the end-to-end batch jobs.
- ``streaming``: the Structured Streaming forms of the jobs and their per-key state.
"""

__all__ = ["functions", "operators", "sources", "sinks", "plans", "streaming"]
