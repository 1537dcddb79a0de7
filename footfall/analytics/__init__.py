"""Reports on traffic, navigation, products, users and data quality."""
