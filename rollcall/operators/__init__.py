"""DataFrame transformations that build the ledger from sheets or are shared across reports."""
