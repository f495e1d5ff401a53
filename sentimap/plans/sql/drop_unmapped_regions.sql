-- Map polygons other than those of the District of Columbia and Puerto Rico.
SELECT shape_id, name, segment, n_points
FROM map_shapes
WHERE name NOT IN ('District of Columbia', 'Puerto Rico')
