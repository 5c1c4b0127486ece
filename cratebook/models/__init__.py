"""Jobs that train and apply models on sheet data.

Models have parameters for every sheet and work, so they are stored as tables, fitted with
aggregations and applied with joins.
"""
