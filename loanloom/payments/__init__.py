"""The payment ledger and its analysis against month-end extracts: balance reconciliation, delinquency and losses."""
