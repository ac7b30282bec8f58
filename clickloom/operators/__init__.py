"""DataFrame operators.

A feature operator takes an ``EventLog``, runs any small preparatory jobs on it (sampling, summary statistics)
and returns a lazy transform that adds columns to the log's rows. Transforms can therefore be prepared
concurrently and then chained, without any of them re-evaluating upstream transforms.
"""
