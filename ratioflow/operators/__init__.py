"""DataFrame -> DataFrame operators: quality rules, staging, marts, reports and audits."""
