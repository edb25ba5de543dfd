"""tierline: sales-commission analytics on Spark.

Vendor statements arrive as raw cell grids, are cleaned into sales lines,
attributed to sales reps through territory rules and harmonised into one fact
table.  Every fact line is priced at the rep's two commission rates, and the
higher rate is paid retroactively once the rep's yearly sales for a product
line reach a threshold.  Reports cover payouts, margin and attainment against
objectives.

All work is expressed as DataFrame transformations so that Catalyst plans it
and the cluster runs it; nothing is collected to the driver except single
parameter values.
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming"]
