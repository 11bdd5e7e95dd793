"""quire: Spark jobs that prepare library catalogues and copyright registers for title matching.

The package turns raw tagged catalogue dumps and transcribed register CSVs into
clean, identified, year-windowed tables and exports, and finds candidate matches
between the two collections. Everything is expressed as DataFrame operations on
built-in Spark functions so that Catalyst plans the work and it scales out.

Layout:

- ``functions``  column expressions (title keys, year parsing, delimited fields)
- ``sources``    readers: catalogue lines, register deliveries, window tables
- ``operators``  table-level operators (ids, windows, register rules, matching)
- ``sinks``      export writers
- ``plans``      whole jobs and the named queries over a folder of tables
- ``streaming``  Structured Streaming versions of the ingest jobs
"""

__version__ = "0.1.0"
