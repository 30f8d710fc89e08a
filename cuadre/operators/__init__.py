"""DataFrame -> DataFrame steps of the reconciliation and planning chains."""
