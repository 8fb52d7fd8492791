"""DataFrame transformations designed to tolerate data skew, where one key holds a large share of the rows."""
