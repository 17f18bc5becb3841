"""Financial planning and analysis jobs on Spark.

The package turns raw finance inputs (a wide unit-economics fact, a long P&L
cube, a versioned ledger, delivered scenario exports and spreadsheet
snapshots) into managerial ledgers, scenario facts and variance reports.
Every job is a composition of DataFrame transformations built from Spark's
own expressions, so Catalyst prunes, pushes down and plans the shuffles.

Sub-packages:

* ``functions``  column expressions: text cleaning, month and amount parsing,
  calendar labels and guarded ratios.
* ``sources``    table readers, sheet-cell extraction and sinks.
* ``operators``  reusable DataFrame -> DataFrame operators.
* ``plans``      the jobs, each a function of ``(spark, data_dir)``.
* ``streaming``  incremental, restartable ingestion jobs.
"""

__version__ = "0.1.0"
