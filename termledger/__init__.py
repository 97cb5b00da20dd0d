"""termledger: receivables analytics on Spark.

Loads an order ledger from raw change feeds into typed tables, gives every
order a 14- or 21-day payment term from its customer's previous calendar
quarter, rolls due dates past weekends and holidays, checks keys and column
rules, and reports on terms, overdue payments, customers and products.

Every operator is a function from DataFrames to a DataFrame, built from
Spark's own relational operators so that Catalyst plans and distributes it.
"""

__version__ = "0.1.0"
