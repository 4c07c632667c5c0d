"""Reports over the cleaned ledger: balances, customers, fraud signals and volumes."""
