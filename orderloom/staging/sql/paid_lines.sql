SELECT * FROM placed_lines WHERE is_paid
