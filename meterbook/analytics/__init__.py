"""Analytics on valid trips, in addition to the two core marts.

The ``trips`` argument is either the persisted staging table or the result of ``valid_trips``.
"""
