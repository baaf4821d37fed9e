"""DataFrame -> DataFrame operators.  Each takes column names as arguments so one
job can serve a whole fleet of meters, zones or users."""
