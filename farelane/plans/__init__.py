"""Batch taxi reports over historical data, implemented as DataFrame transformations.

Unless a report says otherwise: taxis are identified by medallion, compared byte by byte; trips are
ordered by drop-off time with `seq` as the tie-breaker; records are not deduplicated; trips missing
a required field are excluded; and ranking ties are broken by the smallest key.
"""
