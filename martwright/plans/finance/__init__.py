"""Finance: the contract-enforced revenue fact table, its versions and its reconciliation with the legacy ledger."""
