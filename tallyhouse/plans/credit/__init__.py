"""The loan book: maturities, risk classes and credit facilities."""
