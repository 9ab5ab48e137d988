"""Export tables as verifiable file packages, on Spark.

A package is what a downstream receiver gets for one export run: gzip DATA
files of GBK text records capped by uncompressed bytes, a VAL sidecar per DATA
file with its byte and row counts, and one CHECK marker written last. Around
the sink sit the jobs a data team runs with it: numbering retransmissions,
auditing runs, reconciling what was written, checking and delivering the
outbox, and migrating legacy job definitions.

Sub-packages:

* ``sources``   -- reading tables, stored jobs, payload SQL, written packages
* ``functions`` -- column expressions: field rendering, record encoding,
  package names, size labels, legacy job text
* ``operators`` -- DataFrame operators: file layout, audit-log analytics,
  outbox checks, data-quality reports
* ``plans``     -- whole jobs: writing packages, export runs, reconciliation,
  delivery, job migration
* ``streaming`` -- Structured Streaming jobs over the outbox and the run log
* ``estate``    -- ready-to-run jobs over a folder of estate tables, each a
  function of (spark, folder) returning a DataFrame
"""

__version__ = "0.1.0"
