"""Loading, validation and reporting for the paginated JSON ticket extract.

A *run* fetches one saved query for one date window, page by page. Each page is a JSON array of records.
"""
