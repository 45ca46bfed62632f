"""dugout: home-win prediction from categorical game records, as Spark jobs.

Packages:

* ``functions``: column expressions for splitting, cleaning and keying lines;
* ``sources``: readers of the delivered tables and season files, and sinks;
* ``operators``: DataFrame-to-DataFrame steps (ingestion, features, the
  decision tree, metrics, forecasts, reports, sketches, typed records);
* ``plans``: labelled games, evaluations, and one ready-to-run job per
  report (``plans.jobs``), with expected-result SQL in ``plans/sql``;
* ``streaming``: Structured Streaming jobs that keep tables current.
"""

__version__ = "0.1.0"
