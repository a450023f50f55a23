SELECT owner AS retailer_brand, * EXCLUDE (build, owner) FROM history_builds WHERE build = 'by_retailer'
