"""Lending operators: draws, ledger, balances, installments, survival and reports."""
