"""Jobs that maintain the record store and artwork map, and update the sheets from them."""
