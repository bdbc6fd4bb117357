"""Retail price analytics on Spark.

Daily nested product snapshots become a rolling 90-day price history; free-text
promotions become effective unit prices; each product's cheapest store on the
latest day is flagged as a deal when it is unusually low against its history;
and chat-bot users get their watchlists, alerts, random picks and price trends,
all computed for every user at once.
"""

__version__ = "0.1.0"
