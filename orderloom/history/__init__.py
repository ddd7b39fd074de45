"""SCD Type 2 histories of customers and prices, and the queries built on them."""
