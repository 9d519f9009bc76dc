-- The primary host of the volume $1.
1 + len(list_filter(
    [143, 287, 431, 719, 1007, 1061, 1115, 1169, 1313, 1601, 1655, 1919, 2045, 2189, 2405, 2621,
     2837, 3053, 3269, 3485, 3701, 3917, 4133, 4349, 4565, 4877, 5189, 5501, 5813, 6125, 6437],
    lambda bound: bound < $1
))::INTEGER
