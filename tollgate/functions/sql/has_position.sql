-- A plain range would be answered from Parquet statistics, which leave NaN out.
(abs(latitude) <= 90 AND abs(longitude) <= 180 AND latitude <> 0 AND longitude <> 0)
