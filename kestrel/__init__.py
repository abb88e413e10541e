"""kestrel: PySpark jobs for event streams and warehouse tables.

The package is a set of plain ``DataFrame -> DataFrame`` functions:

* ``sources``   - reading message topics, text files and tables;
* ``functions`` - column expressions shared by the jobs (strict parsing,
  separator splitting, JSON field checks, fingerprints);
* ``operators`` - the reusable transformations (windows, rolling state,
  change capture, lineage graphs, profiling, version ranking, sharding);
* ``plans``     - ready-made jobs that bind operators to named tables;
* ``streaming`` - the Structured Streaming forms of the long-running jobs.
"""

__version__ = "0.1.0"
