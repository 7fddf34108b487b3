SELECT row_no, id, organizations.items AS organizations, department.text AS department,
    organization_types.items AS organization_types, description.text AS description,
    website.text AS website, division.text AS division, programs.items AS programs,
    contact.text AS contact, partnership_types.items AS partnership_types,
    engagement.text AS engagement, status.items AS status, agreement.text AS agreement,
    texts.contract_amount, texts.contract_amount_v2, investments.items AS investments,
    science_fields.items AS science_fields, main_product.text AS main_product,
    secondary_product.text AS secondary_product, plan_alignment.text AS plan_alignment,
    challenges.text AS challenges, opportunities.text AS opportunities, texts.modified,
    modified_by.text AS modified_by,
    list_filter(['organizations', 'organization_types', 'programs', 'partnership_types', 'status',
        'investments', 'science_fields'], lambda name, i: tracked[i].plain) AS plain_columns
FROM incoming JOIN (
    SELECT row_no, contract_amount, contract_amount_v2, modified
    FROM cleaned_lines WHERE source = 'new'
) texts USING (row_no)
