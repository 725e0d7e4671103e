SELECT claim_number, policy_number, loss_date, CAST(len(contacts) AS INTEGER) AS n_contacts,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'claimant')[1].name AS claimant_name,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'reporter')[1].name AS reporter_name,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'adjuster')[1].name AS adjuster_name,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'insured')[1].name AS insured_name,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'jeweler')[1].name AS jeweler_name,
  list_filter(contacts, lambda c: lower(trim(c.role)) = 'vendor')[1].name AS vendor_name
FROM claim_headers
