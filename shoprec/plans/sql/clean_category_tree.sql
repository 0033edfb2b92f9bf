-- needs: tree_clean
SELECT categoryid, parentid, category_path FROM tree_clean
