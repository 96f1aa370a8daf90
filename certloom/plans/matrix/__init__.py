"""Jobs that unpivot wide product-by-certification sheets into records and pivot records back into sheets."""
