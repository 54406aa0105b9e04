"""Bronze, silver and gold layers for bank marketing, customer and transaction data on Spark."""
