"""Reports over the star schema: sales, products, stores, promotions and customers."""
