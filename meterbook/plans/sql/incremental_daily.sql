SELECT * FROM updated_daily
