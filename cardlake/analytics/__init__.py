"""Reports on the issuer's customers, cards and ledger."""
