"""ratioflow: life-insurance loss-ratio analytics on Spark.

The package loads policy, premium-payment and claim deliveries into typed raw
tables, labels bad rows with ordered data-quality rules instead of dropping
them, and builds per-policy and monthly loss-ratio marts plus the audits and
reports that go with them.  Everything is expressed with the DataFrame API and
built-in functions so that Catalyst plans it and executors do the work.
"""

__version__ = "0.1.0"
