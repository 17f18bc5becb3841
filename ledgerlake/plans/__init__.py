"""Jobs: each is a function of ``(spark, data_dir)`` returning a DataFrame.

``data_dir`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that also keep a stored table write it below the session's store root
(see ``ledgerlake.session.store_root``).

Modules:

* ``pnl``        managerial P&L ledger from the wide fact, its reports,
                 reconciliation, audits and the monthly wide table;
* ``detail``     P&L detail of the long cube, margin levels and control checks;
* ``margins``    what moved a margin, and which fields explain a control's gap;
* ``closing``    month-end close, four results published together;
* ``ledger``     extract and budget variance of the versioned ledger;
* ``activity``   active sellers, their cohorts and stored counts, late loads;
* ``exports``    delivered export files combined, and how each writes numbers;
* ``scenarios``  the scenario fact from delivered exports, its store, cubes
                 and row-level scenario operations;
* ``cubes``      published cubes read back and compared;
* ``variance``   plan against actual, growth, mix, rankings and periods;
* ``rates``      take-rate derivation and lookup, revenue projection, sensitivity;
* ``reports``    manual overrides and the locale report export;
* ``sheets``     spreadsheet snapshot loaders and the acquisition cost;
* ``dashboards`` long feeds for the dashboards;
* ``refsql``     composition of the reference SQL kept beside the jobs.
"""
