"""cuadre: marketplace sales reconciliation and inventory planning on Spark.

The package turns a seller's raw marketplace exports (payment activities,
settlement movements, the sales report, stock snapshots, the home-stock sheet
and the cost sheet) into three reconciled tables - the sales ledger, the
long-format transaction ledger and the cancelled-sales log - and from the
ledger and current stock derives an inventory plan with days of cover and
suggested reorder quantities.

Every step is a DataFrame transformation; I/O lives in ``cuadre.sources``
(readers and table sinks) and ``cuadre.streaming`` (incremental runs).
"""

__all__ = ["config", "schemas", "session"]
