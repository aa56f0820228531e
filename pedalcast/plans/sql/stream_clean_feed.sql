SELECT DISTINCT * FROM clean_rental_feed
