SELECT column_name, label, count, code FROM category_codes
