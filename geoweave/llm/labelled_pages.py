"""Page layouts labelled by hand, from which the extraction of main texts learns.

``[12]`` stands for a text of about 12 words.  What lies in an element with
``data-main="1"`` is main text, up to one with ``data-main="0"``.  The layouts are
made up, after the habits of common publishing systems.
"""

LAYOUTS = """
<body><header class="site-header"><a href="/">[2]</a><nav class="main-navigation"><ul><li><a>[1]</a></li><li><a>[1]</a></li><li><a>[2]</a></li></ul></nav></header>
<main id="content"><article class="post" data-main="1"><h1 class="entry-title">[8]</h1><div class="entry-meta" data-main="0">[5]</div><div class="entry-content"><p>[60]</p><p>[30]</p><h2>[4]</h2><p>[45]</p><ul><li>[9]</li><li>[14]</li></ul><p>[5]</p></div></article>
<section id="comments" class="comments-area"><h2>[2]</h2><ol class="comment-list"><li class="comment"><div class="comment-body"><p>[25]</p></div></li><li class="comment"><div class="comment-body"><p>[40]</p><p>[9]</p></div></li></ol><form class="comment-form"><p>[8]</p><label>[1]</label></form></section></main>
<aside class="widget-area sidebar"><section class="widget"><h2>[2]</h2><ul><li><a>[6]</a></li><li><a>[7]</a></li></ul></section></aside><footer class="site-footer"><p>[8]</p></footer></body>

<body><div id="header"><div class="logo">[2]</div><div class="menu"><a>[1]</a> <a>[1]</a> <a>[2]</a></div></div><div class="breadcrumb"><a>[1]</a> <a>[2]</a></div>
<div id="main"><div class="content" data-main="1"><h1>[7]</h1><p>[50]</p><div class="ad" data-main="0">[12]</div><p>[35]</p><p>[12]</p><blockquote>[20]</blockquote><p>[70]</p></div><div class="sidebar"><h3>[2]</h3><p>[18]</p><ul><li><a>[5]</a></li></ul></div></div>
<div id="footer">[10]</div></body>

<body><nav><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></nav><div class="ad">[14]</div><article data-main="1"><h1>[9]</h1><p>[4]</p><p>[90]</p><p>[2]</p><p>[25]</p></article><footer>[9]</footer></body>

<body><nav><a>[1]</a><a>[1]</a></nav><div class="advert">[10]</div><article data-main="1"><h1>[12]</h1><p>[12]</p></article><footer>[14]</footer></body>

<body><div class="cookie-notice"><p>[25]</p><button>[1]</button></div><div class="container"><div class="row"><div class="col-left"><ul class="nav"><li><a>[1]</a></li><li><a>[2]</a></li></ul></div>
<div class="col-main"><div class="article-body" data-main="1"><h1>[6]</h1><p>[40]</p><p>[55]</p><figure><figcaption>[8]</figcaption></figure><p>[33]</p></div><div class="related"><h3>[2]</h3><ul><li><a>[8]</a></li><li><a>[7]</a></li></ul></div><div class="newsletter"><p>[15]</p><form><label>[2]</label><button>[1]</button></form></div></div></div></div><div class="copyright">[7]</div></body>

<body><div role="banner"><h2>[2]</h2></div><div role="navigation"><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></div><div role="main" data-main="1"><h1>[5]</h1><p>[65]</p><pre>[15]</pre><p>[22]</p><table><tr><td>[2]</td><td>[3]</td></tr><tr><td>[1]</td><td>[4]</td></tr></table></div><div role="complementary"><p>[16]</p></div><div role="contentinfo">[9]</div></body>

<body><header><h1>[2]</h1><p>[5]</p></header><div id="page"><div class="notice">[18]</div><section class="story" data-main="1"><h2>[9]</h2><p>[48]</p><p>[52]</p><p>[3]</p><aside class="promo" data-main="0"><p>[14]</p></aside><p>[44]</p></section><section class="reader-comments"><h3>[1]</h3><article class="comment"><p>[30]</p></article><article class="comment"><p>[12]</p></article></section></div><footer><ul><li><a>[1]</a></li><li><a>[2]</a></li></ul><p>[8]</p></footer></body>

<body><table><tr><td class="menu"><a>[1]</a><br><a>[2]</a></td><td class="text" data-main="1"><h1>[6]</h1><p>[45]</p><p>[60]</p></td></tr><tr><td class="bottom">[8]</td></tr></table></body>

<body><div class="topbar">[6]</div><div class="wrapper"><main data-main="1"><h1>[8]</h1><div class="byline" data-main="0">[4]</div><div class="share" data-main="0"><a>[1]</a><a>[1]</a></div><p>[38]</p><p>[58]</p><h3>[3]</h3><p>[28]</p><ol><li>[16]</li><li>[11]</li></ol><div class="tags" data-main="0"><a>[1]</a><a>[1]</a></div></main><div class="banner ads">[9]</div><div id="disqus_thread" class="discussion"><div class="reply"><p>[22]</p></div><div class="reply"><p>[35]</p></div></div></div><div class="legal">[20]</div></body>

<body><div class="header">[3]</div><div class="nav"><ul><li><a>[1]</a></li><li><a>[1]</a></li><li><a>[1]</a></li></ul></div><div class="post-content" data-main="1"><h1>[7]</h1>[40]<br>[20]<p>[30]</p><div>[25]</div></div><div class="comments"><div class="comment">[18]</div><div class="comment">[41]</div></div><div class="popup subscribe"><p>[12]</p></div><div class="footer">[11]</div></body>

<body><header><nav><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></nav></header><aside><h2>[2]</h2><p>[20]</p></aside><article data-main="1"><header><h1>[8]</h1></header><section><h2>[4]</h2><p>[50]</p><p>[6]</p></section><section><h2>[3]</h2><p>[36]</p></section><footer data-main="0">[6]</footer></article><form><p>[6]</p><label>[1]</label><select><option>[1]</option><option>[1]</option></select></form><div class="alert">[15]</div><footer>[12]</footer></body>

<body><div class="consent banner">[30]</div><div class="site-menu"><a>[1]</a><a>[1]</a><a>[1]</a></div><div itemprop="articleBody" data-main="1"><p>[55]</p><p>[62]</p><p>[10]</p></div><div class="recommended"><a>[9]</a><a>[8]</a></div><div class="login"><form><label>[1]</label></form></div><div class="bottom-links"><a>[1]</a><a>[1]</a></div></body>

<body><div><div><a>[1]</a> <a>[1]</a> <a>[1]</a></div><div><div data-main="1"><h1>[6]</h1><p>[40]</p><p>[28]</p><p>[3]</p><p>[52]</p></div><div class="comments"><div><p>[20]</p></div><div><p>[33]</p></div></div></div><div class="footer">[9]</div></div></body>

<body><div class="menu"><ul><li><a>[1]</a></li><li><a>[1]</a></li></ul></div><div class="outer"><div class="inner"><div class="text" data-main="1"><p>[35]</p><p>[20]</p><p>[44]</p></div></div><div class="sidebar"><div><p>[15]</p></div></div></div><div><p><a>[2]</a> <a>[1]</a></p></div></body>
"""
