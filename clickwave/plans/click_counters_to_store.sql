SELECT * FROM {click_dashboard}
