"""tapekit: Spark jobs for a consumer-lending loan data tape.

The library builds and checks the daily loan-level snapshot ("tape") of a
lending warehouse: it scores each client's delinquency and default exposure,
builds transaction facts from the loan ledger, reconciles the tape with the
contract system of record, repairs days in place, and monitors freshness and
volume. Every job is a DataFrame / SQL / Structured Streaming plan.

Subpackages:

* ``sources``   -- reading the data set, JDBC sources, the change feed, and
  the warehouse tables the jobs write to.
* ``functions`` -- column expressions and schema transforms shared by jobs.
* ``operators`` -- read-only transforms (eligibility, ledger facts,
  reconciliation, portfolio reports, data checks, contract extracts).
* ``plans``     -- jobs that change tables: loads, repairs, backups, exports.
* ``streaming`` -- Structured Streaming jobs over the change feed and preloads.
"""

__version__ = "0.1.0"
