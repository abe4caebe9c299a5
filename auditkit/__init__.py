"""Compliance sampling on Spark.

Selects, for any number of branch scopes in one job, the trades, KYC changes
and leveraged accounts an auditor reviews, and the listings behind
them (trade blotter, approver directory).  Every job is a chain of DataFrame
operations over the dealer's tables; see the README for the job list.
"""

__version__ = "0.1.0"
