"""``DataFrame -> DataFrame`` building blocks.

Every function here is lazy: it only declares a plan.  Inputs are the stored relations
(readings, hourly, stations, pages) or the outputs of other operators.
"""
