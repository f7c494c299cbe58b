"""Reports and models over requests, stored points, spans and sensor readings.

Functions that take ``points`` expect long format: db, metric, ts, val and a map of tags. Stores,
store dumps and ``get_accepted_points`` all provide this format.
"""
