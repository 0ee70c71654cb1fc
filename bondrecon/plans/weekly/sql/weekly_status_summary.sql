SELECT count(*) FILTER (status = 'Coupon Changed') AS coupon_changed,
       count(*) FILTER (status = 'Price Changed') AS price_changed,
       count(*) FILTER (status = 'New') AS new_bonds,
       count(*) FILTER (status = 'Expired') AS expired_bonds
FROM ${weekly_changes}
