"""End-to-end jobs: the ledger chain, the inventory plan and the reports."""
