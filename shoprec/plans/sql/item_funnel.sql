-- needs: i_activity
SELECT itemid, view_to_cart_rate, cart_to_purchase_rate FROM i_activity
