"""DataFrame-to-DataFrame transformations. None of them reads from or writes to caller-supplied paths.

Input and output schemas, where null means missing:

    observations   id, lat, lon, time, <outputs>, <extras>
    product        time, [depth], lat, lon, <variables>
    anchors        id, status, cell_<axis>, n_<axis>, first_<axis>, window_<axis>
    windows        id, [lat_i, lon_i, time_i], lat, lon, time, <channels>
    packed windows id, lat, lon, time, <channels>, all arrays except the id
    cube           id, lat_i, lon_i, time_i, <channels>

Window size is fixed by the match settings and does not grow with the data, so partitioning
by ``id`` avoids skew regardless of how the observations are distributed.
"""
