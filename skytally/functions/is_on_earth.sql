-- A condition on the enclosing row. NaN is tested apart, since file statistics do not show it.
isfinite(latitude + longitude) AND abs(latitude) <= 90 AND abs(longitude) <= 180
