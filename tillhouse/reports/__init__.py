"""Business reports computed from the star schema.

Facts are aggregated before dimension joins wherever possible, so hot keys such as the walk-in
account and the best sellers contribute only a few rows. Otherwise ``operators.skew`` salts them.
Unpartitioned windows only process one row per day or attribute value; anything that grows with
the data uses ``operators.ordered``.
"""
