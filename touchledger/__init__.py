"""touchledger: marketing attribution on Spark.

Cleans raw job, call and form exports, links each completed job to the paid
calls and forms that came before it, splits the revenue over those touches
and lays it next to keyword spend, so return on ad spend can be read per
campaign, keyword, geography and month.
"""

__version__ = "0.1.0"
