"""hiregrid: job-postings analytics on Spark.

Landed search-result pages are turned into typed arrivals, deduplicated
first-wins against a store of postings, tagged with skills from a
configurable dictionary, checked for quality and summarised into demand,
salary and hiring reports.  Every operator is a ``DataFrame -> DataFrame``
function built from Spark's own expressions, so Catalyst plans the work and
it scales with the cluster.
"""

__all__ = ["session"]
